SELECT vendor_number, month_end, coalesce(sum(dollars), 0)::DOUBLE AS open_dollars,
       count(DISTINCT po_number) AS open_pos,
       coalesce(sum(dollars) FILTER (month_end - invoice_date > 30), 0)::DOUBLE
           AS dollars_over_30_days,
       max(month_end - invoice_date)::INT AS oldest_days
FROM purchases
JOIN (SELECT last_day(make_date(2024, range, 1)) AS month_end FROM range(1, 13))
    ON invoice_date <= month_end AND coalesce(pay_date > month_end, true)
WHERE vendor_number IS NOT NULL
GROUP BY vendor_number, month_end
