"""DuckDB reference queries for exact k-NN search over the precomputed embeddings."""

_HAS_VALID_EMBEDDING = (
    "len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64"
)

NEAREST_PASSAGES = f"""
    SELECT question_id,
           (row_number() OVER (PARTITION BY question_id ORDER BY distance, passage_id))::INTEGER AS hit_rank,
           passage_id, source_path, distance
    FROM (SELECT question_id, embedding::DOUBLE[] AS asked FROM kb_questions WHERE {_HAS_VALID_EMBEDDING}),
    LATERAL (
        SELECT passage_id, source_path,
               list_sum(list_transform(embedding::DOUBLE[], lambda x, i: (x - asked[i]) * (x - asked[i]))) AS distance
        FROM kb_passages WHERE {_HAS_VALID_EMBEDDING}
        ORDER BY distance, passage_id LIMIT 4
    )
"""

QUESTION_CONTEXTS = f"""
    SELECT question_id,
           string_agg('[Source: ' || source || ']\n' || passage_text, '\n\n---\n\n' ORDER BY hit_rank) AS context,
           list_sort(list(DISTINCT source)) AS sources, question AS user_message
    FROM (SELECT *, coalesce(source_path, 'unknown') AS source FROM ({NEAREST_PASSAGES}))
    JOIN kb_passages USING (passage_id)
    JOIN kb_questions USING (question_id)
    WHERE question IS NOT NULL
    GROUP BY question_id, question
"""
