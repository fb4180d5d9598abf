$1 ->> ('$[' || list_max([at_ - 1 FOR name, at_ IN $2 IF name IN ($3)]) || '].value')
