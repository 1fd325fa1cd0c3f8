"""DuckDB SQL implementation of the signature query for dense saved models."""

MODEL_SIGNATURES = """
WITH sized AS (
    SELECT run_id, coalesce(len(layer.weights), 0) AS n_weights, coalesce(len(layer.bias), 0) AS n_biases,
           len(list_filter(list_concat(layer.weights, layer.bias), lambda x: isfinite(x))) AS n_finite,
           coalesce(lag(n_biases) OVER (PARTITION BY run_id ORDER BY depth), 3 * image_size ** 2) AS n_inputs
    FROM (SELECT run_id, image_size, unnest(layers) AS layer, generate_subscripts(layers, 1) AS depth
          FROM saved_models)
), summed AS (
    SELECT run_id, sum(n_weights + n_biases) AS n_values,
           bool_and(n_weights > 0 AND n_weights = n_inputs * n_biases AND n_finite = n_weights + n_biases) AS fits
    FROM sized GROUP BY ALL
)
SELECT run_id, 'float32' AS dtype, [-1, 3, image_size, image_size] AS input_shape,
       [-1, coalesce(len(layers[-1].bias), 0)::INT] AS output_shape, coalesce(n_values, 0)::BIGINT AS n_parameters,
       image_size > 0 AND coalesce(fits, false) AS is_sound
FROM saved_models LEFT JOIN summed USING (run_id)
"""
