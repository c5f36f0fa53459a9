(SELECT * FROM ${messages} WHERE status = 'ok')
