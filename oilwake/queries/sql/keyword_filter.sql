-- uses: stories
SELECT id, published, source, title, keywords FROM stories WHERE len(keywords) > 0
