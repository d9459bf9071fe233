-- Shipments missing a recipient or sender, with the gaps filled from address, customer and warehouse.
WITH o AS (SELECT id, min(customer_name) AS cust FROM customer_order GROUP BY 1),
w AS (SELECT id, min(name) AS wname, min(address) AS waddr FROM warehouse GROUP BY 1),
s AS (
  SELECT s.id, s.recipient, s.sender, o.cust, w.wname, w.waddr,
         trim(coalesce(split_part(s.address, ',', 1), '')) AS f1, trim(coalesce(split_part(s.address, ',', 2), '')) AS f2,
         trim(coalesce(split_part(s.address, ',', 3), '')) AS f3, trim(coalesce(split_part(s.address, ',', 4), '')) AS f4
  FROM shipment s LEFT JOIN o ON o.id = s.order_id LEFT JOIN w ON w.id = s.warehouse_id
  WHERE s.recipient IS NULL OR s.sender IS NULL
)
SELECT id AS shipment_id,
       coalesce(recipient, {'full_name': coalesce(cust, 'Customer'), 'phone': NULL::VARCHAR, 'email': NULL::VARCHAR,
                            'company': NULL::VARCHAR,
                            'street': CASE WHEN f1 = '' AND f2 = '' THEN NULL ELSE f1 || ', ' || f2 END,
                            'city': nullif(f3, ''), 'region': NULL::VARCHAR,
                            'postcode': nullif(regexp_extract(f4, '[0-9]+'), ''), 'country': f4,
                            'delivery_notes': NULL::VARCHAR}) AS recipient,
       coalesce(sender, {'full_name': NULL::VARCHAR, 'phone': NULL::VARCHAR, 'email': NULL::VARCHAR, 'company': wname,
                         'street': waddr, 'city': NULL::VARCHAR, 'region': NULL::VARCHAR, 'postcode': NULL::VARCHAR,
                         'country': NULL::VARCHAR, 'delivery_notes': NULL::VARCHAR}) AS sender
FROM s
