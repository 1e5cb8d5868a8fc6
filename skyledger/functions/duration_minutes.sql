CASE WHEN regexp_full_match($text, '\s*(-?\d+ days?\s*)?(-?\d+:[0-5]\d:[0-5]\d(\.\d+)?)?\s*')
      AND regexp_matches($text, '\d')
THEN 1440 * coalesce(try_cast(regexp_extract($text, '(-?\d+) day', 1) AS BIGINT), 0)
     + if(regexp_matches($text, '-\d+:'), -1, 1)
     * coalesce(60 * try_cast(regexp_extract($text, '(\d+):', 1) AS BIGINT)
                + try_cast(regexp_extract($text, ':(\d+):', 1) AS BIGINT), 0)
END
