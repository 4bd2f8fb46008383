SELECT nullif(COLUMNS(*), '') FROM yield_extract WHERE campana = '2024'
