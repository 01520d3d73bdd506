-- uses: stories
SELECT id, hits, sentiment FROM stories
