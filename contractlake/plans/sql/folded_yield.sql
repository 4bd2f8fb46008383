SELECT * FROM {clean_yield usable_yield=recoded_yield}
