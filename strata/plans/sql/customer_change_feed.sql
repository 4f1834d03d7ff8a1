WITH times AS (SELECT DISTINCT _extracted_at AS t FROM customer_extracts ORDER BY t DESC LIMIT 2),
     o AS (SELECT DISTINCT CustomerID, PersonID, StoreID, TerritoryID, AccountNumber, ModifiedDate
           FROM customer_extracts WHERE _extracted_at = (SELECT min(t) FROM times)),
     n AS (SELECT DISTINCT CustomerID, PersonID, StoreID, TerritoryID, AccountNumber, ModifiedDate
           FROM customer_extracts WHERE _extracted_at = (SELECT max(t) FROM times))
SELECT n.CustomerID, 'insert' AS _change_type, n.PersonID, n.StoreID, n.TerritoryID, n.AccountNumber, n.ModifiedDate
FROM n WHERE n.CustomerID NOT IN (SELECT CustomerID FROM o)
UNION ALL
SELECT o.CustomerID, 'delete', o.PersonID, o.StoreID, o.TerritoryID, o.AccountNumber, o.ModifiedDate
FROM o WHERE o.CustomerID NOT IN (SELECT CustomerID FROM n)
UNION ALL
SELECT n.CustomerID, 'update', n.PersonID, n.StoreID, n.TerritoryID, n.AccountNumber, n.ModifiedDate
FROM n JOIN o ON n.CustomerID = o.CustomerID
WHERE n.PersonID IS DISTINCT FROM o.PersonID OR n.StoreID IS DISTINCT FROM o.StoreID
   OR n.TerritoryID IS DISTINCT FROM o.TerritoryID OR n.AccountNumber IS DISTINCT FROM o.AccountNumber
   OR n.ModifiedDate IS DISTINCT FROM o.ModifiedDate
