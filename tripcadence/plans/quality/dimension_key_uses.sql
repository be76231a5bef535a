-- How often the extract uses each dimension key, and whether it is new.
SELECT dimension, dimension_key, count(*) AS uses, is_new FROM extract_mentions GROUP BY ALL
