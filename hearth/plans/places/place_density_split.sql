-- Venue rows and categorized venue rows per place; dense above 86.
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
)
SELECT place, count(*) AS venues, count(venue_category) AS categorized,
       CASE WHEN count(venue_category) > 86 THEN 'dense' ELSE 'sparse' END AS cohort
FROM v GROUP BY place
