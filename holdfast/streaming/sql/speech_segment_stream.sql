WITH frames AS (
    SELECT DISTINCT interview_id, recorded_at + to_milliseconds(30 * i) AS start
    FROM (
        SELECT interview_id, recorded_at, unnest(range(len(frame_rms))) AS i, unnest(frame_rms) AS level,
            unnest(frame_speech) AS speech
        FROM interview_attempts
    )
    WHERE i IS NOT NULL AND (level >= 104 OR speech)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 1980 MILLISECONDS) OVER (PARTITION BY interview_id ORDER BY start) AS segment
    FROM (SELECT *, start - lag(start) OVER (PARTITION BY interview_id ORDER BY start) AS pause FROM frames)
)
SELECT
    interview_id, min(start) AS segment_start, max(start) + INTERVAL 30 MILLISECONDS AS segment_end,
    count(*) AS active_frames
FROM numbered
GROUP BY interview_id, segment
