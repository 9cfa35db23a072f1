doc[0-9]{1,18}: [1-9][0-9]{0,8}(, [1-9][0-9]{0,8})*
