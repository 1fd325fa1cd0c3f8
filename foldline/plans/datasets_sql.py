"""DuckDB SQL implementations of the dataset queries."""

_IMAGES = r"""(
    SELECT dataset, rel_path, file_id, nullif(part.fold, '') AS fold, part.split, part.class_name, part.name,
           concat_ws('/', nullif(part.fold, ''), part.split) AS subset
    FROM (
        SELECT *, regexp_extract(
            rel_path, '(?s)^(?:(fold[^/]*)/)?(train|val|test)/([^/]+)/(.*\.(?i:jpg|jpeg|png))$',
            ['fold', 'split', 'class_name', 'name']) AS part
        FROM dataset_files)
    WHERE part.name <> ''
)"""

CORPUS_INVENTORY = """
SELECT split_part(folder, '/', 1) AS top_folder, count(*) AS n_files,
       count(*) FILTER (file_name LIKE '%.jpg') AS n_jpg,
       count(*) FILTER (file_name LIKE '%.jpg' AND folder = split_part(folder, '/', 1)) AS n_jpg_direct,
       coalesce(sum(octet_length(content)) FILTER (file_name LIKE '%.jpg'), 0)::BIGINT AS jpg_bytes,
       max(modified_at) AS last_modified
FROM corpus_files GROUP BY ALL
"""

CLASS_LIST_READ = r"""
SELECT dataset, (line_no - 1)::INT AS class_id, regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g') AS class_name
FROM (
    SELECT dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no, len(lines) AS n_pieces
    FROM (SELECT dataset, string_split(body, chr(10)) AS lines FROM class_lists))
WHERE line_no < n_pieces OR line <> ''
"""

CLASS_LIST_WRITE = f"""
SELECT dataset, count(*)::INT AS n_classes, string_agg(class_name || chr(10), '' ORDER BY class_name) AS body
FROM (SELECT DISTINCT dataset, class_name FROM {_IMAGES}) GROUP BY ALL
"""

CLASS_ID_CHECK = f"""
WITH by_folder AS (
    SELECT DISTINCT dataset, subset, class_name,
           (dense_rank() OVER (PARTITION BY dataset, subset ORDER BY class_name) - 1)::INT AS folder_id
    FROM {_IMAGES}
), by_list AS (
    SELECT dataset, subset, class_name, min(class_id) AS list_id
    FROM ({CLASS_LIST_READ}) JOIN (SELECT DISTINCT dataset, subset FROM by_folder) USING (dataset)
    WHERE class_name <> '' GROUP BY ALL
)
SELECT *, CASE WHEN list_id IS NULL THEN 'not_listed' WHEN folder_id IS NULL THEN 'no_folder'
               ELSE 'other_id' END AS problem
FROM by_folder FULL JOIN by_list USING (dataset, subset, class_name)
WHERE folder_id IS DISTINCT FROM list_id
"""

DATASET_MANIFEST = f"""
SELECT dataset, rel_path, fold, split, class_name,
       (dense_rank() OVER (PARTITION BY dataset ORDER BY class_name) - 1)::INT AS label, file_id
FROM {_IMAGES}
"""

DATASET_PROFILE = """
SELECT dataset, coalesce(array_to_string(parts[1:depth], '/'), '') AS directory,
       count(DISTINCT parts[depth + 1]) FILTER (depth + 1 < len(parts)) AS n_subdirs,
       count(*) FILTER (depth + 1 = len(parts)) AS n_files, count(*) AS n_files_below
FROM (SELECT dataset, string_split(rel_path, '/') AS parts, unnest(range(len(parts))) AS depth FROM dataset_files)
GROUP BY ALL
"""

DATASET_SHARE_AUDIT = rf"""
WITH counted AS (
    SELECT dataset, count(*) FILTER (subset IN ('train', 'fold0/train')) AS n_train,
           count(*) FILTER (subset IN ('val', 'fold0/val')) AS n_val, count(*) FILTER (subset = 'test') AS n_test
    FROM (SELECT DISTINCT dataset FROM dataset_files) LEFT JOIN {_IMAGES} USING (dataset) GROUP BY ALL
), named AS (
    SELECT * EXCLUDE (whole), nullif(regexp_extract(dataset, 'tr\d+_va\d+_te\d+$'), '') AS claimed,
           'tr' || round(100 * n_train / whole)::INT || '_va' || round(100 * n_val / whole)::INT
                || '_te' || round(100 * n_test / whole)::INT AS actual
    FROM (SELECT *, nullif(n_train + n_val + n_test, 0) AS whole FROM counted)
)
SELECT *, coalesce(claimed = actual, false) AS agrees FROM named
"""

FOLD_DISCOVERY = f"""
SELECT dataset, fold, (row_number() OVER (PARTITION BY dataset ORDER BY fold) - 1)::INT AS position,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'val') AS n_val
FROM (SELECT DISTINCT dataset, split_part(rel_path, '/', 1) AS fold FROM dataset_files WHERE rel_path LIKE 'fold%/%')
LEFT JOIN {_IMAGES} USING (dataset, fold)
GROUP BY dataset, fold
"""

FOLD_LAYOUT_CHECK = f"""
WITH placed AS (SELECT *, fold IS NOT NULL AND split <> 'test' AS in_fold FROM {_IMAGES}),
folds AS (SELECT dataset, count(DISTINCT fold)::INT AS n_folds FROM placed WHERE in_fold GROUP BY ALL),
items AS (
    SELECT dataset, bool_or(subset = 'test') AS in_test, count(*) FILTER (in_fold) AS n_copies,
           count(DISTINCT fold) FILTER (in_fold) AS n_holding, count(*) FILTER (in_fold AND split = 'val') AS n_val
    FROM placed GROUP BY dataset, class_name, name HAVING bool_or(in_fold)
)
SELECT dataset, n_folds, count(*) AS n_items, count(*) FILTER (in_test) AS n_in_test,
       count(*) FILTER (n_copies > n_holding) AS n_in_both, count(*) FILTER (n_val <> 1) AS n_not_val_once,
       count(*) FILTER (n_holding < n_folds) AS n_missing,
       n_in_test + n_in_both + n_not_val_once + n_missing = 0 AS is_valid
FROM items JOIN folds USING (dataset) GROUP BY dataset, n_folds
"""

EVAL_BATCHES = f"""
SELECT *, position // 32 AS batch_no, count(*) OVER (PARTITION BY dataset, subset, position // 32)::INT AS batch_size
FROM (
    SELECT dataset, rel_path, subset,
           row_number() OVER (PARTITION BY dataset, subset ORDER BY class_name, name) - 1 AS position
    FROM {_IMAGES} WHERE split <> 'train')
"""
