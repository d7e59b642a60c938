SELECT CASE WHEN contains(failure_summary, 'sex') THEN '性别错误'
            WHEN contains(failure_summary, 'age') THEN '年龄错误'
            WHEN contains(failure_summary, 'telephone') THEN '电话错误'
            WHEN contains(failure_summary, 'bloodtype') THEN '血型错误'
            WHEN contains(failure_summary, 'creditscore') THEN '信用分错误'
            WHEN contains(failure_summary, 'housingareas') THEN '住房面积错误'
            ELSE '其他错误' END AS error_type,
       count(*) AS error_count
FROM invalid_data
GROUP BY error_type
