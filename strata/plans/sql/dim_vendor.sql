SELECT * FROM (VALUES (1, 'Creative Mobile Technologies, LLC', 'CMT'), (2, 'VeriFone Inc.', 'VTS'))
  AS v(vendor_id, vendor_name, vendor_code)
