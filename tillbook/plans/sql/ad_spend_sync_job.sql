SELECT * FROM merged_ad_spend
