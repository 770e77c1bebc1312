SELECT count(*) AS hit_count, landing_page FROM $all_landings GROUP BY landing_page
