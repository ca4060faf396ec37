"""The star schema: dimension and fact builders, the load ledger, and table storage."""
