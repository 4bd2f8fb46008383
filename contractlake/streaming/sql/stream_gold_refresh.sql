SELECT * FROM {merged_gold} WHERE campana = '2025'
