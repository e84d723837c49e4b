-- Places ranked for each kind of buyer by their venues in the groups that the buyer looks for.
WITH v AS (
  SELECT g.place, e.value->>'$.venue.categories[0].name' AS venue_category
  FROM (SELECT DISTINCT place, latitude, longitude, fetched_at, payload FROM venue_responses) g,
       json_each(json_extract(g.payload, '$.response.groups[0].items')) e
), b AS (
  SELECT * FROM (VALUES ('job seeker', 'Professional & Other Places'), ('retiree', 'Shops & Service'),
                        ('retiree', 'Outdoors & Recreation'), ('investor', 'Arts & Entertainment')) AS t(buyer, cat_group)
), wanted AS (SELECT DISTINCT buyer, venue_category FROM b JOIN venue_categories USING (cat_group)),
n AS (
  SELECT k.buyer, v.place, count(w.buyer) AS suitable_venues
  FROM v CROSS JOIN (SELECT DISTINCT buyer FROM b) k
  LEFT JOIN wanted w ON w.buyer = k.buyer AND w.venue_category = v.venue_category
  GROUP BY k.buyer, v.place
)
SELECT buyer, place, suitable_venues, rank() OVER (PARTITION BY buyer ORDER BY suitable_venues DESC) AS position FROM n
