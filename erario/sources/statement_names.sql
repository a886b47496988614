SELECT * FROM (VALUES
    ('balance', 'finanzas/Balance_Presupuestario_CP/raw/', 'F4_Balance_Presupuestario_LDF_CP', 'balance_cp_'),
    ('expenditure', 'finanzas/Egresos_Detallado_CP/raw/', 'F6_a_EAPED_Clas_Obj_Gas_LDF_CP', 'egresos_cp_'),
    ('revenue', 'finanzas/Ingresos_Detallado_CP/raw/', 'F5_Edo_Ana_Ing_Det_LDF_CP', 'ingresos_cp_')
) AS names (dataset, folder, stem, job_prefix)
