-- uses: lead_time_statistics
SELECT count(*) AS vendor_count, avg(avg_lead_time_days) AS mean_lead_days,
       median(avg_lead_time_days) AS median_lead_days, min(avg_lead_time_days) AS min_lead_days,
       max(avg_lead_time_days) AS max_lead_days
FROM lead_time_statistics
