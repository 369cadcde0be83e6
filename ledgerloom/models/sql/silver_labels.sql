SELECT * FROM address_labels WHERE blockchain = 'quorvane'
