-- The double columns of flight_records.
COLUMNS('_delay$|^taxi_|^crs_elapsed_time$|^air_time$|^distance$|^cancelled$|^diverted$')
