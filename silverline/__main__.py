from silverline.cli import main

main()
