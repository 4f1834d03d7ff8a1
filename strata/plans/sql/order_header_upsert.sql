SELECT SalesOrderID, RevisionNumber, OrderDate, DueDate, ShipDate, Status, OnlineOrderFlag, CustomerID,
       TerritoryID, SubTotal, TaxAmt, Freight, TotalDue, ModifiedDate
FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY _extracted_at DESC) AS rn
      FROM order_header_extracts) t
WHERE rn = 1
