-- Each usable yield message, once.
SELECT DISTINCT * EXCLUDE (source) FROM {usable_yield} WHERE source = 'feed'
