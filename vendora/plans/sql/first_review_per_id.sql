-- with: silver
SELECT * FROM deduplicated_reviews
