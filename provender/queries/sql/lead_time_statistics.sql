-- uses: po_lead_times
SELECT vendor_number, count(*) FILTER (is_valid) AS total_pos,
       avg(lead_days) FILTER (is_valid) AS avg_lead_time_days,
       min(lead_days) FILTER (is_valid) AS min_lead_time_days,
       max(lead_days) FILTER (is_valid) AS max_lead_time_days,
       var_pop(lead_days) FILTER (is_valid) AS lead_time_variance,
       count(*) FILTER (NOT is_valid) AS negative_lead_time_count
FROM po_lead_times
GROUP BY vendor_number
HAVING bool_or(is_valid)
