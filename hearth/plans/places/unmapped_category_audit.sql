-- Venue categories missing from the category map (exact text), with venue
-- and place counts.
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
SELECT venue_category, count(*) AS venues, count(DISTINCT place) AS places
FROM v
WHERE venue_category IS NOT NULL
  AND venue_category NOT IN (SELECT venue_category FROM venue_categories WHERE venue_category IS NOT NULL)
GROUP BY venue_category
