WITH days AS (
    SELECT vendor_number, brand, po_date, arg_max(purchase_price, row_no) AS price,
           lag(price) OVER (PARTITION BY vendor_number, brand ORDER BY po_date) AS day_before
    FROM purchases
    WHERE vendor_number IS NOT NULL AND brand IS NOT NULL AND po_date IS NOT NULL
      AND purchase_price > 0
    GROUP BY vendor_number, brand, po_date
), periods AS (
    SELECT vendor_number, brand, price, min(po_date) AS valid_from, count(*) AS order_days
    FROM (
        SELECT *, count(*) FILTER (price IS DISTINCT FROM day_before)
                      OVER (PARTITION BY vendor_number, brand ORDER BY po_date) AS period
        FROM days
    )
    GROUP BY vendor_number, brand, period, price
)
SELECT vendor_number, brand, valid_from, lead(valid_from) OVER in_turn - 1 AS valid_to,
       price::DOUBLE AS purchase_price, (lag(price) OVER in_turn)::DOUBLE AS previous_price,
       order_days
FROM periods
WINDOW in_turn AS (PARTITION BY vendor_number, brand ORDER BY valid_from)
