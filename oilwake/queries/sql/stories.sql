-- Each story's first sighting.
-- uses: scored_sightings
SELECT * FROM scored_sightings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, entry_id) = 1
