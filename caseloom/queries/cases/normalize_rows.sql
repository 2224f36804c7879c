-- The normalized flags, country, age and date of every raw row.
-- uses: trimmed_rows
SELECT row_order, dataset_id,
  CASE serious WHEN 'serious' THEN 'serious' WHEN 'not serious' THEN 'not_serious' ELSE 'unknown' END
    AS seriousness,
  CASE WHEN fulfillexpeditecriteria IN ('yes', 'no') THEN fulfillexpeditecriteria ELSE 'unknown' END
    AS expedited,
  coalesce(occurcountry, primarysource_reportercountry) AS country,
  coalesce(occurcountry, 'fallback') AS country_source,
  age_number * CASE age_unit
    WHEN 'year' THEN 1e0 WHEN 'month' THEN 1e0 / 12e0
    WHEN 'week' THEN 1e0 / 52.1775e0 WHEN 'day' THEN 1e0 / 365.25e0
  END AS age_years,
  CASE WHEN age_years IS NULL THEN 'unknown' WHEN age_years < 18 THEN '0-17'
    WHEN age_years < 65 THEN '18-64' WHEN age_years < 75 THEN '65-74'
    WHEN age_years < 85 THEN '75-84' ELSE '85+'
  END AS age_bucket,
  CASE WHEN regexp_full_match(trimmed_date, '[0-9]{8}') AND trimmed_date >= '0001'
    THEN try_strptime(trimmed_date, '%Y%m%d')::DATE
  END AS received_date
FROM trimmed_rows
