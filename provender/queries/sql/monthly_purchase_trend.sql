WITH months AS (
    SELECT strftime(po_date, '%Y-%m') AS year_month, round(coalesce(sum(dollars), 0), 2) AS spend,
           count(DISTINCT vendor_number) AS active_vendors, count(DISTINCT po_number) AS total_pos
    FROM purchases WHERE po_date IS NOT NULL AND purchase_price > 0 GROUP BY year_month
)
SELECT year_month, spend::DOUBLE AS monthly_purchase_dollars, active_vendors, total_pos,
       earlier::DOUBLE AS prev_month_dollars,
       round((100 * (spend - earlier) / nullif(earlier, 0))::DECIMAL(38, 9), 1)::DOUBLE
           AS mom_change_pct
FROM (SELECT *, lag(spend) OVER (ORDER BY year_month) AS earlier FROM months)
