WITH t AS (SELECT DISTINCT CustomerID, PersonID, StoreID, TerritoryID, AccountNumber, ModifiedDate
           FROM customer_extracts WHERE _extracted_at = (SELECT min(_extracted_at) FROM customer_extracts)),
     s AS (SELECT DISTINCT CustomerID, PersonID, StoreID, TerritoryID, AccountNumber, ModifiedDate
           FROM customer_extracts WHERE _extracted_at = (SELECT max(_extracted_at) FROM customer_extracts))
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE CustomerID NOT IN (SELECT CustomerID FROM s WHERE CustomerID IS NOT NULL)
   OR CustomerID IS NULL
