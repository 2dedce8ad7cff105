SELECT path, modified_at, line_no, pos::INTEGER AS pos, token FROM drop_tokens
