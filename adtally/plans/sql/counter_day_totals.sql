-- Sum of each code's measure per counter table and day.
SELECT target, pt,
       CAST(sum(event100) AS BIGINT) AS event100, CAST(sum(event101) AS BIGINT) AS event101,
       CAST(sum(event102) AS BIGINT) AS event102, CAST(sum(event103) AS BIGINT) AS event103,
       CAST(sum(event801) AS BIGINT) AS event801, CAST(sum(event802) AS BIGINT) AS event802,
       CAST(sum(event803) AS BIGINT) AS event803, CAST(sum(event804) AS BIGINT) AS event804
FROM counter_rows
GROUP BY target, pt
