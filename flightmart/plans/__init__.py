"""End-to-end jobs that read the sources, run the pipeline steps in order, and write the results."""
