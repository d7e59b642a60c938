SELECT keyword || '错误' AS error_type,
       (SELECT count(*) FROM invalid_data WHERE contains(error_details, keyword)) AS error_count
FROM (VALUES ('性别'), ('年龄'), ('电话'), ('血型'), ('信用分'), ('住房面积')) AS classes (keyword)
