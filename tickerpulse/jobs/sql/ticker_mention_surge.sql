-- Each day's mentions against the ticker's mean over the seven calendar days before.
counted AS (SELECT ticker, date, count(*) AS mentions FROM item_link_rows GROUP BY ticker, date),
compared AS (
    SELECT d.date, d.ticker, d.mentions,
           coalesce((SELECT sum(w.mentions) FROM counted w
                     WHERE w.ticker = d.ticker AND w.date BETWEEN d.date - 7 AND d.date - 1), 0) / 7 AS usual
    FROM counted d
),
surged AS (SELECT *, round(mentions / greatest(usual, 1), 10) AS surge FROM compared),
result AS (
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY surge DESC, mentions DESC, ticker) AS rank,
           ticker, CAST(mentions AS BIGINT) AS mentions, CAST(usual AS DOUBLE) AS usual, surge
    FROM surged
)
