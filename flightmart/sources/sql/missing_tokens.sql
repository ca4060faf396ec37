-- The ways in which delimited files spell a missing value.
('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
