-- Share of each place's venue rows per category group, zero filled over all
-- groups; unmapped and uncategorized venues stay in the denominator.
WITH v AS (
  SELECT * FROM (
    SELECT g.place, g.place_lat, g.place_lng, CAST(e.key AS INTEGER) AS pos,
           e.value->>'$.venue.name' AS venue,
           CAST(e.value->'$.venue.location.lat' AS DOUBLE) AS venue_lat,
           CAST(e.value->'$.venue.location.lng' AS DOUBLE) AS venue_lng,
           e.value->>'$.venue.categories[0].name' AS venue_category
    FROM (SELECT DISTINCT place, latitude AS place_lat, longitude AS place_lng,
                 json_extract(payload, '$.response.groups[0].items') AS items,
                 fetched_at, payload
          FROM venue_responses) g, json_each(g.items) e
  ) WHERE pos < 100
), m AS (SELECT DISTINCT venue_category, cat_group FROM venue_categories),
voc AS (SELECT DISTINCT cat_group FROM venue_categories WHERE cat_group IS NOT NULL),
tot AS (SELECT place, count(*) AS total FROM v GROUP BY place),
hits AS (SELECT v.place, m.cat_group, count(*) AS n FROM v JOIN m ON m.venue_category = v.venue_category
         GROUP BY v.place, m.cat_group),
shares AS (
  SELECT t.place, voc.cat_group, CAST(coalesce(h.n, 0) AS DOUBLE) / t.total AS share
  FROM tot t CROSS JOIN voc LEFT JOIN hits h ON h.place = t.place AND h.cat_group = voc.cat_group
)
SELECT * FROM shares
