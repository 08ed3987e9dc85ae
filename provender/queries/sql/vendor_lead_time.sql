-- uses: lead_time_statistics, vendor_name_map
SELECT vendor_number, vendor_name, l.* EXCLUDE (vendor_number)
FROM lead_time_statistics l LEFT JOIN vendor_name_map USING (vendor_number)
