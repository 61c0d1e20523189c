SELECT first(channel ORDER BY n DESC, channel)
FROM (SELECT preferred_channel AS channel, count(preferred_channel) AS n FROM $x GROUP BY ALL)
