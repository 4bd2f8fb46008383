SELECT * FROM {clean_yield} WHERE campana = '2024'
