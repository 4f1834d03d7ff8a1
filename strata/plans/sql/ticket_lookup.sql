SELECT ticket_id, customer_id, issue, category, resolution, created_date, resolved_date, satisfaction_score, status
FROM support_tickets
WHERE contains(issue, 'Wi-Fi')
