WITH snaps AS (
  SELECT DISTINCT CustomerID, PersonID, StoreID, TerritoryID, AccountNumber, ModifiedDate, _extracted_at
  FROM customer_extracts),
marked AS (
  SELECT *,
         lag(struct_pack(p := PersonID, s := StoreID, t := TerritoryID, a := AccountNumber))
           OVER (PARTITION BY CustomerID ORDER BY _extracted_at) AS prev,
         row_number() OVER (PARTITION BY CustomerID ORDER BY _extracted_at) AS rn
  FROM snaps),
versions AS (
  SELECT * FROM marked
  WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(p := PersonID, s := StoreID, t := TerritoryID, a := AccountNumber))
SELECT CustomerID, PersonID, StoreID, TerritoryID, AccountNumber, ModifiedDate,
       _extracted_at AS effective_start_date,
       lead(_extracted_at) OVER (PARTITION BY CustomerID ORDER BY _extracted_at) AS effective_end_date,
       lead(_extracted_at) OVER (PARTITION BY CustomerID ORDER BY _extracted_at) IS NULL AS is_current
FROM versions
