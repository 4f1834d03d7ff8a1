WITH times AS (SELECT DISTINCT _extracted_at AS t FROM customer_extracts),
     t1 AS (SELECT min(t) AS t FROM times),
     t2 AS (SELECT min(t) AS t FROM times WHERE t > (SELECT t FROM t1)),
     h AS (SELECT DISTINCT CustomerID, PersonID, StoreID, TerritoryID, AccountNumber, ModifiedDate
           FROM customer_extracts WHERE _extracted_at = (SELECT t FROM t1)),
     s AS (SELECT DISTINCT CustomerID, PersonID, StoreID, TerritoryID, AccountNumber, ModifiedDate
           FROM customer_extracts WHERE _extracted_at = (SELECT t FROM t2)),
     changed AS (
       SELECT h.CustomerID FROM h JOIN s ON h.CustomerID = s.CustomerID
       WHERE h.PersonID IS DISTINCT FROM s.PersonID OR h.StoreID IS DISTINCT FROM s.StoreID
          OR h.TerritoryID IS DISTINCT FROM s.TerritoryID OR h.AccountNumber IS DISTINCT FROM s.AccountNumber)
SELECT h.*, (SELECT t FROM t1) AS effective_start_date,
       CASE WHEN h.CustomerID IN (SELECT CustomerID FROM changed) THEN (SELECT t FROM t2) END AS effective_end_date,
       h.CustomerID NOT IN (SELECT CustomerID FROM changed) AS is_current
FROM h
UNION ALL
SELECT s.*, (SELECT t FROM t2), CAST(NULL AS TIMESTAMP), true
FROM s
WHERE s.CustomerID IN (SELECT CustomerID FROM changed) OR s.CustomerID NOT IN (SELECT CustomerID FROM h)
