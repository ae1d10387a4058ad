SELECT text AS measurement FROM topic_messages WHERE source = 'typed'
