-- Header names (split on commas, stripped, value_no_errors renamed) checked against the required columns.
WITH h AS (
  SELECT file_name,
         list_transform(string_split(header_line, ','),
           lambda x: CASE WHEN regexp_replace(x, '^\s+|\s+$', '', 'g') = 'value_no_errors' THEN 'value_no_err'
                     ELSE regexp_replace(x, '^\s+|\s+$', '', 'g') END) AS names
  FROM station_csv_files
  WHERE suffix(file_name, '.csv')
)
SELECT file_name,
       list_filter(['time', 'raw_value', 'value_no_err', 'man_remove', 'ffill', 'stamp', 'outbound', 'frozen',
                    'outlier', 'depth_s', 'level'], lambda r: NOT list_contains(names, r)) AS missing_columns,
       list_contains(names, 'frozen_high') AS has_frozen_high,
       list_filter(names, lambda n: NOT list_contains(['time', 'raw_value', 'value_no_err', 'man_remove', 'ffill', 'stamp',
                    'outbound', 'frozen', 'outlier', 'depth_s', 'level', 'frozen_high'], n)) AS extra_columns,
       len(list_filter(['time', 'raw_value', 'value_no_err', 'man_remove', 'ffill', 'stamp', 'outbound', 'frozen',
                    'outlier', 'depth_s', 'level'], lambda r: NOT list_contains(names, r))) = 0 AS valid
FROM h
