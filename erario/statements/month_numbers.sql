SELECT unnest(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
    'octubre', 'noviembre', 'diciembre']) AS month_name, unnest(range(1, 13)) AS month_number
