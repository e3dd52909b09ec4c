WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON len(one.vector) = len(other.vector)
    WHERE one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON target = links.vec_id
)
SELECT vec_id, coalesce(any_value(partners), 0) AS n_links, min(target) AS component_id,
       vec_id = min(target) AS kept
FROM reached LEFT JOIN (SELECT vec_id, count(*) AS partners FROM links GROUP BY ALL) USING (vec_id)
GROUP BY vec_id
