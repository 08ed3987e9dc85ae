-- uses: vendor_summary, monthly_sales, reconcile_totals
WITH months AS (SELECT count(DISTINCT year_month) AS n FROM monthly_sales),
must_be_zero(check_name, observed) AS (
    SELECT 'unique_keys', count(*) - count(DISTINCT (vendor_number, brand)) FROM vendor_summary
    UNION ALL SELECT 'finite_margins', count(*) FROM vendor_summary WHERE isinf(profit_margin)
    UNION ALL
    SELECT 'unsold_not_negative', count(*) FROM vendor_summary WHERE unsold_inventory_value < 0
    UNION ALL
    SELECT 'names_unpadded', count(*) FROM purchases
    WHERE regexp_matches(vendor_name, '^[\s\v\pZ\x85]|[\s\v\pZ\x85]$')
)
SELECT check_name, observed, observed = 0 AS passed FROM must_be_zero
UNION ALL
SELECT 'sales_only_present', count(*), count(*) > 0
FROM vendor_summary WHERE cost_basis_available = 0
UNION ALL
SELECT 'turnover_differs', count(*) FILTER (differs), bool_or(differs)
FROM (
    SELECT round(stock_turnover, 10) <> round(sell_through_rate, 10) AS differs
    FROM vendor_summary WHERE row_type = 'matched_purchase_and_sales'
)
UNION ALL
SELECT 'twelve_months', n, CASE WHEN n >= 12 THEN n = 12 END FROM months
UNION ALL
SELECT replace(measure, 'purchases', 'purchase') || '_total', totals_match::BIGINT,
       CASE WHEN measure <> 'freight' OR (FROM months) >= 12 THEN totals_match END
FROM reconcile_totals
