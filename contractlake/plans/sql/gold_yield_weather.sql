SELECT * FROM {gold_rows} WHERE campana = '2024'
