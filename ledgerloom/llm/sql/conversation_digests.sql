SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256,
    length(trained) AS loss_chars, sha256(trained) AS loss_sha256, formatted_chars
FROM (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn, role, text) AS spoken,
        string_agg(concat(if(role = 'assistant', text, '')), '' ORDER BY turn, role, text) AS trained,
        (length('<s>') + sum(
            length(CASE role
                WHEN 'system' THEN '[SYS][/SYS]'
                WHEN 'user' THEN '[INST][/INST]'
                WHEN 'assistant' THEN '[REPLY]</s>'
                ELSE concat('[ROLE]', role, '[SAYS][/ROLE]') END)
            + length(concat(text))
            + len(regexp_extract_all(
                concat(role, ' ', text), '\\|</?s>|\[(/?(SYS|INST|ROLE)|REPLY|SAYS)\]'))
        ))::BIGINT AS formatted_chars
    FROM conversations
    GROUP BY conv_id
)
