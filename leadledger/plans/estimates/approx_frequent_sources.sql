SELECT *, (sum(sessions) OVER (PARTITION BY channel))::BIGINT AS channel_sessions
FROM (
    SELECT {{group_channel: channel_group}} AS channel, source, sum(sessions)::BIGINT AS sessions
    FROM web_traffic
    WHERE web_traffic.sessions > 0 AND source <> ''
    GROUP BY ALL
)
QUALIFY sessions * 200 >= channel_sessions
