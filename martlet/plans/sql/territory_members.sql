SELECT t.territory_id, t.territory_name, t.territory_group, t.country_code, c.country_name
FROM dim_territory t LEFT JOIN dim_country c ON c.country_code = t.country_code
