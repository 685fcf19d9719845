-- Trimmed listings with an advertisement, in cities, published in 2015-2018.
clean_cont AS (
    SELECT * FROM listings
    WHERE id IN (SELECT id FROM trim_cont)
      AND type_id = 'F8EM'
      AND year(first_day_exposition) IN (2015, 2016, 2017, 2018)
),
clean_disc AS (
    SELECT * FROM listings
    WHERE id IN (SELECT id FROM trim_disc)
      AND type_id = 'F8EM'
      AND year(first_day_exposition) IN (2015, 2016, 2017, 2018)
),
