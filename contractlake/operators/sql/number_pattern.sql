-- Decimal text with optional sign, point and exponent, and white space around it.
'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'
