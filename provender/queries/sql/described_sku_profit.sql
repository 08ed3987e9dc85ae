-- uses: named_sku_profit, price_list_dedup
SELECT k.*, coalesce(wording, l.description) AS description, actual_price, volume
FROM named_sku_profit k LEFT JOIN price_list_dedup l USING (brand)
