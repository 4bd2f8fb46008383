SELECT c_custkey::INT AS c_custkey,
       nullif(c_name, '') AS c_name,
       c_nationkey::INT AS c_nationkey,
       c_acctbal,
       nullif(c_mktsegment, '') AS c_mktsegment
FROM customer
