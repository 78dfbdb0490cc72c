SELECT seq, kind, 'payment_method' AS field_name, payment_method AS bad_value FROM request_log
WHERE kind IN ('checkout', 'import_order')
  AND payment_method NOT IN ('credit_card', 'debit_card', 'upi', 'net_banking', 'cash_on_delivery')
UNION
SELECT seq, kind, 'status', status FROM request_log
WHERE CASE kind
    WHEN 'import_order' THEN status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled')
    WHEN 'set_payment' THEN status NOT IN ('pending', 'completed', 'failed', 'refunded')
    WHEN 'set_shipment' THEN status NOT IN ('pending', 'in_transit', 'out_for_delivery', 'delivered', 'returned') END
