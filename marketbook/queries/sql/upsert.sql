SELECT * FROM load_spot WHERE action != 'kept'
