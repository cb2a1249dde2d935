-- Records on the topic.
SELECT CAST(COUNT(*) AS BIGINT) AS messages FROM position_messages
