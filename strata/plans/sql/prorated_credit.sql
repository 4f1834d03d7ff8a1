SELECT t.ticket_id, t.customer_id, s.plan, c.charge AS monthly_charge,
       CAST(date_diff('day', t.resolved_date, last_day(t.resolved_date)) AS INTEGER) AS days_remaining,
       c.charge * (date_diff('day', t.resolved_date, last_day(t.resolved_date)) / 30.0) AS credit
FROM support_tickets t
LEFT JOIN subscribers s ON t.customer_id = s.customer_id
LEFT JOIN (VALUES ('Basic 4G', 25.0), ('Unlimited 5G', 60.0), ('Business Pro', 90.0), ('Family Share', 120.0),
                  ('Prepaid Lite', 15.0)) AS c(plan, charge) ON s.plan = c.plan
WHERE lower(trim(t.category)) = 'billing' AND t.resolved_date IS NOT NULL
