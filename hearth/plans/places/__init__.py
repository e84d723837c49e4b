"""Place study: locate and clean listed places, flatten nearby-venue
responses, profile places by venue category group and segment them with
k-means."""
