SELECT * FROM (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
                      (5, 'Negotiated fare'), (6, 'Group ride')) AS r(ratecode_id, ratecode_name)
