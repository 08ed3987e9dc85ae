WITH calendar AS (
    SELECT generate_series(date_trunc('week', min(sales_date)), date_trunc('week', max(sales_date)),
                           INTERVAL 7 DAY)::DATE[]
    FROM store_sales
), ordered AS (
    SELECT vendor_number, date_trunc('week', po_date)::DATE AS week, coalesce(sum(dollars), 0) AS x
    FROM purchases WHERE purchase_price > 0 GROUP BY ALL
), sold AS (
    SELECT vendor_no AS vendor_number, date_trunc('week', sales_date)::DATE AS week,
           coalesce(sum(sales_dollars), 0) AS y
    FROM store_sales GROUP BY ALL
), series AS (
    SELECT vendor_number, week, coalesce(ordered.x, 0) AS x, coalesce(sold.y, 0) AS y
    FROM (SELECT *, unnest((FROM calendar)) AS week FROM (SELECT DISTINCT vendor_number FROM sold))
    LEFT JOIN ordered USING (vendor_number, week)
    LEFT JOIN sold USING (vendor_number, week)
    QUALIFY count(ordered.x) OVER (PARTITION BY vendor_number) > 0
        AND count(sold.y) OVER (PARTITION BY vendor_number) > 0
)
SELECT a.vendor_number, lag_weeks, count(b.y) AS week_pairs,
       CASE WHEN count(DISTINCT a.x) FILTER (b.y IS NOT NULL) > 1 AND count(DISTINCT b.y) > 1
            THEN corr(a.x, b.y) END AS correlation
FROM (SELECT *, unnest(range(-4, 5))::INT AS lag_weeks FROM series) a
LEFT JOIN series b ON b.vendor_number = a.vendor_number AND b.week = a.week + 7 * lag_weeks
GROUP BY a.vendor_number, lag_weeks
